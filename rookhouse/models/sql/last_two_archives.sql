-- uses: listed_archives
SELECT * FROM listed_archives QUALIFY row_number() OVER (PARTITION BY username ORDER BY archive_index DESC) <= 2
