SELECT ('0x' || left(md5(stadium_id), 15))::BIGINT AS stadium_key, * FROM ref_stadium
