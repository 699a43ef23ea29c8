-- Flags as integers, half to even, NULL as 0.
SELECT partitioned, change_from, id, coalesce(CAST(round_even(gsm_out, 0) AS INTEGER), 0) AS gsm_out, coalesce(CAST(round_even(lte, 0) AS INTEGER), 0) AS lte, coalesce(CAST(round_even(umts, 0) AS INTEGER), 0) AS umts, coalesce(CAST(round_even(nr, 0) AS INTEGER), 0) AS nr, coalesce(CAST(round_even(nr_dss, 0) AS INTEGER), 0) AS nr_dss, coalesce(CAST(round_even(nr_nsa_sa, 0) AS INTEGER), 0) AS nr_nsa_sa, coalesce(CAST(round_even(nr_sa, 0) AS INTEGER), 0) AS nr_sa
FROM release_cells
