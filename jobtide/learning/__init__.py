"""Models trained on job postings: roles, salaries, skill discovery, topics and word embeddings."""
