-- One release of every state, as stored.
SELECT * FROM release_cells WHERE change_from = '202401'
