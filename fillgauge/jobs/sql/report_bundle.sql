-- uses: daily_improvement_report, improvement_attribution, improvement_cube, trader_scorecard, best_and_worst_swaps, order_fill_summary, settlement_netting, net_of_fee_improvement
SELECT 'daily_trend' AS report, count(*) AS row_count FROM daily_improvement_report
UNION ALL SELECT 'daily_change', count(*) FROM improvement_attribution
UNION ALL SELECT 'breakdown', count(*) FROM improvement_cube
UNION ALL SELECT 'traders', count(*) FROM trader_scorecard
UNION ALL SELECT 'extreme_swaps', count(*) FROM best_and_worst_swaps
UNION ALL SELECT 'orders', count(*) FROM order_fill_summary
UNION ALL SELECT 'settlements', count(*) FROM settlement_netting
UNION ALL SELECT 'fees', count(*) FROM net_of_fee_improvement
