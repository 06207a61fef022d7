-- Scores a table named cases, whose rows hold the epoch of a checkpoint and eight filled inputs.
WITH scaled AS (
    SELECT cases.*, [(inputs[i] - centers[i]) / spreads[i] FOR i IN range(1, 9)] AS x
    FROM cases JOIN model_checkpoints USING (epoch)
),
distinct_inputs AS MATERIALIZED (
    SELECT row_number() OVER () AS input_id, * FROM (SELECT DISTINCT epoch, x FROM scaled)
),
first_units AS MATERIALIZED (
    SELECT epoch, unit, w1[8 * unit - 7 : 8 * unit] AS weights, b1[unit] AS bias
    FROM (SELECT *, unnest(range(1, 65)) AS unit FROM model_checkpoints)
),
second_units AS MATERIALIZED (
    SELECT epoch, w2[64 * unit - 63 : 64 * unit] AS weights, b2[unit] AS bias, w3[unit] AS onward, b3
    FROM (SELECT *, unnest(range(1, 33)) AS unit FROM model_checkpoints)
),
hidden AS (
    SELECT input_id, epoch,
           list(greatest(0, bias + list_dot_product(weights, x)) ORDER BY unit) AS h
    FROM distinct_inputs JOIN first_units USING (epoch)
    GROUP BY input_id, epoch
),
outputs AS (
    SELECT input_id,
           b3 + sum(onward * greatest(0, bias + list_dot_product(weights, h))) AS prediction
    FROM hidden JOIN second_units USING (epoch)
    GROUP BY input_id, b3
)
SELECT * FROM scaled JOIN distinct_inputs USING (epoch, x) JOIN outputs USING (input_id)
