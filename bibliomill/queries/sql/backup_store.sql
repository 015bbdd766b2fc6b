SELECT * FROM publications
