SELECT seq, op, missing FROM (
  SELECT DISTINCT seq, op,
    CASE WHEN op = 'review' THEN list_filter([CASE WHEN stars IS NULL THEN 'stars' END,
                                              CASE WHEN review IS NULL OR review = '' THEN 'review' END], lambda x: x IS NOT NULL)
         ELSE list_filter([CASE WHEN order_id IS NULL OR order_id = '' THEN 'order_id' END,
                           CASE WHEN status IS NULL OR status = '' THEN 'status' END], lambda x: x IS NOT NULL) END AS missing
  FROM shop_requests WHERE op = 'review' OR (op = 'order_status' AND channel = 'staff'))
WHERE len(missing) > 0
