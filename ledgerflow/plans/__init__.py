"""Jobs: each reads the raw tables under a data folder and runs one report or table build."""
