-- The refreshed panel, had the feeds ended with the month before the newest climate update.
WITH cut_off AS (
    SELECT date_trunc('month', max(issued_at AT TIME ZONE 'UTC')) AS moment FROM climate_updates
),
known_climate AS (
    FROM climate_updates WHERE issued_at AT TIME ZONE 'UTC' < (FROM cut_off)
),
known_values AS (
    FROM home_value_updates WHERE issued_at AT TIME ZONE 'UTC' < (FROM cut_off)
)
SELECT * FROM (
    WITH climate_updates AS (FROM known_climate), home_value_updates AS (FROM known_values)
    SELECT * FROM ${feature_panel_refresh}
)
