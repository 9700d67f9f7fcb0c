SELECT * FROM ${harvest_images}
