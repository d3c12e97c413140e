-- uses: stored_features
SELECT r.* REPLACE (if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon),
       name_trigram, category_canon, phone_text AS phone, website_text AS website, phone_norm,
       website_norm, extra_features
FROM osm_raw r JOIN stored_features ON osm_type = type AND osm_id = id
