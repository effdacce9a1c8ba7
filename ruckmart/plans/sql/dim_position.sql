SELECT * FROM ref_position
