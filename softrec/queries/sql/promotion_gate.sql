WITH reported AS (SELECT model_name, round(bic, 2) AS bic FROM information_criteria)
SELECT model_name, baseline, bic, baseline_bic, bic <= baseline_bic AS accepted,
       if(accepted, 'PendingManualApproval', NULL) AS approval_status
FROM reported,
     (SELECT 'default' AS baseline, 1e9 AS baseline_bic
      UNION ALL SELECT 'in_service', bic FROM reported WHERE model_name = 'full_5')
