WITH words(word) AS (VALUES ('green'), ('Green'), ('GREEN'), ('een'), ('rose'), ('gr_en'), ('%green%'), (''))
SELECT w.word, (SELECT count(*) FROM part_catalog p WHERE contains(p.p_name, w.word)) AS matching_parts
FROM words w
