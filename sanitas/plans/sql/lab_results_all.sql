-- with: _lab_feed
SELECT * FROM results
