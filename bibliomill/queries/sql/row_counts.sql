SELECT count(*) AS loaded, count(*) FILTER (year IS NOT NULL AND country IS NOT NULL) AS valid FROM publications
