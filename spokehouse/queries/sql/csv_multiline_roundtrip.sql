SELECT * FROM feedbacks
