SELECT * FROM permit_pairs
