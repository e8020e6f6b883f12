-- uses: linear_scores
SELECT hash, name AS score_name, score FROM linear_scores
