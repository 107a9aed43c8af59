SELECT customer_key, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE is_in_rapid_repeat_group)::BIGINT AS in_group_purchases,
       count(*) FILTER (WHERE is_rapid_repeat_candidate)::BIGINT AS rapid_repeat_candidates,
       max(rapid_repeat_group_size)::BIGINT AS longest_run,
       CASE WHEN count(*) > 0 THEN (2 * count(*) FILTER (WHERE is_rapid_repeat_candidate) * 10000 + count(*))
                                   // (2 * count(*)) / 100.0 END AS candidate_share_pct
FROM fct_purchases
GROUP BY customer_key
ORDER BY rapid_repeat_candidates DESC, customer_key NULLS FIRST
