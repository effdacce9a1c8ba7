"""Reports for coaches and scouts: standings, form, and team, player and squad statistics."""
