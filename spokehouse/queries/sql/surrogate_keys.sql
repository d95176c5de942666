SELECT rental_id FROM rentals
