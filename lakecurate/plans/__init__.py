"""Jobs and queries over the lake's input tables, one module per feed or concern."""
