{corrected}
