-- Cell columns the history stores.
SELECT * EXCLUDE (geom, nr_gesamt, nr_alle) FROM release_cells
