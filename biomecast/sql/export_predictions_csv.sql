-- with: _modern, _fossil
SELECT * FROM predictions
