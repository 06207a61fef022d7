-- Once every row has arrived, the streamed panel is the batch panel.
SELECT * FROM ${feature_panel}
