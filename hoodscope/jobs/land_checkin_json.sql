-- uses: delivered_checkins
SELECT * FROM delivered_checkins
