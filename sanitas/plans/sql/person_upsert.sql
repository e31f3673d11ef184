-- with: _register_current
SELECT * FROM pe_cur
