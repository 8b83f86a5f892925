-- uses: listing_lines
SELECT * FROM listing_lines
