SELECT region_id, region FROM raw_regions
