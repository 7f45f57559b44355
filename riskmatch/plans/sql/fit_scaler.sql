WITH cells AS (
    SELECT unnest(range(9))::INTEGER AS slot, unnest(inputs) AS x
    FROM profile_inputs
    WHERE source = 'needs'
),
fitted AS (
    SELECT slot, unnest(['standard', 'minmax', 'robust']) AS kind,
           unnest([avg(x), min(x), quantile_cont(x, 0.5)]) AS center,
           unnest([stddev_pop(x), max(x) - min(x),
                   quantile_cont(x, 0.75) - quantile_cont(x, 0.25)]) AS spread
    FROM cells
    GROUP BY slot
)
SELECT kind, slot, center, if(spread = 0, 1, spread) AS scale FROM fitted
