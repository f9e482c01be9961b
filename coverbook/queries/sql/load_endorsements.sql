-- uses: delivered_objects typed_objects
SELECT * EXCLUDE (loaded_at) FROM typed_objects
