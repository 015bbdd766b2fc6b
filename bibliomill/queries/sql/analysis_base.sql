SELECT * FROM publications WHERE year IS NOT NULL AND country IS NOT NULL
