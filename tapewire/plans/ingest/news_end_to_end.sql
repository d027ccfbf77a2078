SELECT DISTINCT title AS headline, sentiment FROM accepted_articles JOIN word_labels ON text = title
