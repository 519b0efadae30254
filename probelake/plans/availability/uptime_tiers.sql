SELECT target, tier, ((100 - tier) * 315360)::DECIMAL(12, 3) AS budget_seconds,
       lost / (ok + lost) * 31536000 AS projected_seconds, ok * 100 >= tier * (ok + lost) AS is_met
FROM totals, unnest([99, 99.9, 99.95, 99.99, 99.999]::DECIMAL(5, 3)[]) tiers(tier)
