-- Each question's tool, figures and best note.
SELECT * FROM question_answers
