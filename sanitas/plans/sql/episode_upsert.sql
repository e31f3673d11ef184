-- with: _register_current
SELECT * FROM ep_cur
