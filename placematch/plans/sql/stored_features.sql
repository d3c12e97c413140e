-- The feature columns of every place as the feature tables hold them.
-- uses: places, name_heuristics
SELECT fsq_id, osm_type, osm_id, trigrams AS name_trigram, category AS category_canon, phone_text,
       website_text, phone AS phone_norm, website AS website_norm,
       to_json(struct_pack(
           name_lower, name_no_punct, name_no_punct_space, name_no_legal_suffix, name_token_count,
           name_length
       ))::VARCHAR AS extra_features
FROM places JOIN name_heuristics USING (place_key)
