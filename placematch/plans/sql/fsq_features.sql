-- uses: stored_features
SELECT r.* REPLACE (if(isnan(lat), NULL, lat) AS lat, if(isnan(lng), NULL, lng) AS lng),
       name_trigram, category_canon, phone_norm, website_norm, extra_features
FROM fsq_raw r JOIN stored_features ON fsq_id = id
