SELECT * FROM ranked_posts WHERE place <= 5
