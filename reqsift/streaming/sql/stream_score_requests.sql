-- uses: newest_model_scores
SELECT * FROM newest_model_scores
