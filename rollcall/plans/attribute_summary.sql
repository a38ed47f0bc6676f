SELECT league_id, home_town, count(*)::BIGINT AS people_count, sum(trophies)::BIGINT AS total_trophies,
  sum(distance_km)::DOUBLE AS total_km
FROM members GROUP BY league_id, home_town
