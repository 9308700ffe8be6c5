{report}
