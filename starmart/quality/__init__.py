"""Pre- and post-load data quality checks that profile the sources and measure data lost in cleaning."""
