-- Overlapping assignments of one rep and kind, clipped to each period they touch.
WITH a AS (
  SELECT DISTINCT assignment_id, rep_id, kind, effective_start, effective_end
  FROM rep_assignments WHERE effective_end IS NULL OR effective_end >= effective_start
),
pairs AS (
  SELECT x.rep_id, x.kind, x.assignment_id AS assignment_id_a, y.assignment_id AS assignment_id_b,
         greatest(x.effective_start, y.effective_start) AS os,
         CASE WHEN x.effective_end IS NULL THEN y.effective_end
              WHEN y.effective_end IS NULL THEN x.effective_end
              ELSE least(x.effective_end, y.effective_end) END AS oe
  FROM a x JOIN a y ON x.rep_id = y.rep_id AND x.kind = y.kind AND x.assignment_id < y.assignment_id
)
SELECT p.comp_period_id, q.rep_id, q.kind, q.assignment_id_a, q.assignment_id_b,
       greatest(q.os, p.period_start) AS overlap_start,
       least(coalesce(q.oe, p.period_end), p.period_end) AS overlap_end
FROM pairs q JOIN comp_periods p
  ON p.period_end >= q.os AND (q.oe IS NULL OR p.period_start <= q.oe)
WHERE q.oe IS NULL OR q.os <= q.oe
