SELECT msg_partition, msg_offset, headline, source_name FROM decoded_news
