-- Going through CSV loses nothing.
SELECT * FROM ${labelled_panel}
