SELECT *, coalesce(strings['headline'], strings['title']) AS headline,
       strings['source'] AS source_name
FROM typed_messages WHERE topic = 'stock_news'
