SELECT * FROM attached
