-- with: _register_current
SELECT * FROM st_cur
