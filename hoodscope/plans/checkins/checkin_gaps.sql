-- uses: visits
SELECT business_id, seq, checkin_time, previous_time, gap_seconds FROM visits
