SELECT * FROM ${feature_panel} WHERE price_change IS NOT NULL
