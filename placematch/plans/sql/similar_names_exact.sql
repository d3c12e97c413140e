-- uses: name_overlaps
SELECT * FROM name_overlaps WHERE jaccard >= 0.8
