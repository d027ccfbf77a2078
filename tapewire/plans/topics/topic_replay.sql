SELECT msg_partition, msg_offset, msg_time, text FROM all_messages WHERE topic = 'stock_reddit'
