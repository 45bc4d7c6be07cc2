"""Jobs that build the validated star schema from raw trip files and keep it up to date."""
