"""Jobs that load a table folder and run the analyses, alone or all together."""
