SELECT DISTINCT trade_date, query_id, split_name, group_size FROM $prepare_ranking_sets
