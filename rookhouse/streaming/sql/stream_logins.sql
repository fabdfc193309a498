-- uses: profile_polls
SELECT DISTINCT username, reported_dt AS login_dt FROM profile_polls WHERE reported_dt IS NOT NULL
