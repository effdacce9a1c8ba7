SELECT * EXCLUDE (landed_at)
    REPLACE (if(name = 'Davrin Keldersby' AND team = 'Bisjosfield Shrikes', 'Davrin Kelder', name) AS name)
FROM player_stats
