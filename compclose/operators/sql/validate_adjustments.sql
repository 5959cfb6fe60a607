-- Adjustments with missing reason, approval, approver, period or amount.
WITH a AS (SELECT DISTINCT ON (adjustment_id) * FROM adjustments),
d AS (
  SELECT adjustment_id, comp_period_id, rep_id,
    list_filter([
      CASE WHEN reason_code IS NULL OR trim(reason_code) = '' THEN 'missing_reason' END,
      CASE WHEN approved IS NOT TRUE THEN 'not_approved' END,
      CASE WHEN approved IS TRUE AND (approved_by IS NULL OR trim(approved_by) = '') THEN 'missing_approver' END,
      CASE WHEN approved_date < created_ts::DATE THEN 'approved_before_created' END,
      CASE WHEN comp_period_id IS NULL THEN 'missing_period' END,
      CASE WHEN amount IS NULL THEN 'missing_amount' END
    ], lambda x: x IS NOT NULL) AS defects
  FROM a
)
SELECT * FROM d WHERE len(defects) > 0
