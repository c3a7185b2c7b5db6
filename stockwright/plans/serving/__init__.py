"""Jobs that process the reservation, order and status change feeds."""
