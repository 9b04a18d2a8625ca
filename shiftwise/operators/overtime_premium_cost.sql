WITH paid AS (
    SELECT entry_id, worker_id, agency, date, in_minute, date_trunc('week', date)::DATE AS week_start,
           strftime(date, '%Y-%m') AS month,
           greatest(0, (out_minute - in_minute + 1440) % 1440 - coalesce(lunch_minutes, 30)) AS minutes
    FROM shifts WHERE agency IS NOT NULL
), priced AS (
    SELECT p.*,
           coalesce((SELECT r.base_rate FROM wage_rates r
                     WHERE r.worker_id = p.worker_id AND r.effective_date <= p.date
                     ORDER BY r.effective_date DESC, r.rate_id DESC LIMIT 1), 16.00)
           * (1 + coalesce((SELECT m.markup FROM agency_markups m JOIN agencies a USING (agency_id)
                            WHERE a.name = p.agency AND m.effective_date <= p.date
                            ORDER BY m.effective_date DESC, m.markup_id DESC LIMIT 1), 0)) AS rate,
           sum(minutes) OVER (PARTITION BY worker_id, week_start, agency, month
                              ORDER BY date, in_minute, entry_id) AS so_far
    FROM paid p
), split AS (
    SELECT *, greatest(0, so_far - 2400) - greatest(0, so_far - minutes - 2400) AS overtime FROM priced
), sums AS (
    SELECT agency, month, sum(overtime) / 60 AS overtime_hours,
           round((sum(minutes * rate) / 60)::DECIMAL(38, 9), 2) AS flat_cost,
           round((sum(overtime * rate) * 0.5 / 60)::DECIMAL(38, 9), 2) AS premium
    FROM split GROUP BY agency, month
)
SELECT *, flat_cost + premium AS premium_cost FROM sums
