"""Reading and writing tables: raw day folders, detail tables, report stores."""
