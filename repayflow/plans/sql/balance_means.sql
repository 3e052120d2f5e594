-- @part_of dues_features
SELECT lan, avg_mob_due, avg_pre_due_pos, avg_due_loan_count, avg_monthend_pos, avg_bounce_pos, avg_unresolved_pos, avg_current_bounce_pos, avg_current_unresolved_pos, avg_emi_amount_expected_retro, avg_bounce_tp3_pos, avg_bounce_tp5_pos, avg_current_monthend_pos, avg_proportion_of_payment, avg_credit_utilization FROM whole
