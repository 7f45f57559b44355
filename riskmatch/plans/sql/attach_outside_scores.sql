SELECT * FROM attached_scores
