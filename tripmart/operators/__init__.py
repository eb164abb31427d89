"""DataFrame-to-DataFrame operators. None of them triggers a job except the explicit size and
constraint checks; Catalyst plans each composition as a whole."""
