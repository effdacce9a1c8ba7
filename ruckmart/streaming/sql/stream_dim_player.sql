SELECT * FROM dim_player
