"""Given names by script and gender, for finding people in texts and for renaming them."""

from __future__ import annotations

_LATIN_FEMALE = """
Abigail Ada Adriana Agnes Agnieszka Aisha Alejandra Alessandra Alexandra Alice Alicia Alina Alison Amanda Amelia Amina Amy Ana Anastasia
Andrea Angela Angelina Anika Anita Anja Anna Annabelle Anne Annette Annie Antonia Anya Ariana Astrid Audrey Aurora Ava Ayesha Barbara Beatrice Beatriz
Becky Bernadette Beth Bethany Betty Beverly Bianca Birgit Bonnie Brenda Brianna Bridget Brigitte Brittany Camila Camille Carla Carmen Carol Carolina
Caroline Carolyn Cassandra Catherine Cecilia Celine Charlotte Chiara Chloe Christina Christine Cindy Claire Clara Claudia Colleen Connie Cristina Cynthia
Dagmar Daniela Danielle Deborah Debra Deepa Denise Diana Diane Dolores Donna Doris Dorothy Edith Eileen Elaine Eleanor Elena Elisa Elisabeth Elizabeth Ella Ellen
Elsa Emily Emma Erica Erika Esther Eva Evelyn Fatima Fernanda Fiona Florence Frances Francesca Franziska Frieda Gabriela Gabrielle Gail Georgina Gertrude Gina
Giulia Gloria Greta Gretchen Gwendolyn Hannah Harriet Heather Heidi Helen Helena Helga Ida Ilse Imogen Ines Ingrid Irene Irina Isabel Isabella Isabelle Ivana
Jacqueline Jana Jane Janet Janice Jasmine Jean Jeanette Jennifer Jenny Jessica Jill Joan Joanna Joanne Johanna Josephine Joyce Juanita Judith Judy Julia Juliana Julie
Juliette Karen Karin Karina Katarina Kate Katharina Katherine Kathleen Kathryn Kathy Katie Katja Kayla Kelly Kimberly Kirsten Kristen Kristina Lakshmi Larissa Laura
Lauren Leah Leila Lena Leticia Lillian Linda Lisa Liz Lorraine Louise Lucia Lucy Luisa Lydia Madeline Madison Magdalena Malgorzata Manuela Margaret Margarita Maria
Mariana Marie Marilyn Marina Marion Marjorie Marlene Marta Martha Martina Mary Matilda Maureen Megan Mei Melanie Melissa Mercedes Mia Michelle Mildred Miriam Molly Monica
Monika Monique Nadia Nancy Naomi Natalia Natalie Natasha Nicole Nina Nora Olga Olivia Pamela Patricia Paula Pauline Peggy Penelope Petra Phyllis Priya Rachel Ramona
Rebecca Regina Renate Renee Rhonda Rita Roberta Rosa Rosemary Roxanne Ruth Sabine Sabrina Sally Samantha Sandra Sara Sarah Shannon Sharon Sheila Shirley Silvia
Simone Sofia Sonia Sophia Sophie Stacy Stefanie Stella Stephanie Sue Susan Susanne Suzanne Svetlana Sylvia Tamara Tanya Tatiana Teresa Theresa Tiffany Tina Tracy
Ursula Valentina Valerie Vanessa Vera Veronica Victoria Viktoria Virginia Vivian Wanda Wendy Wilhelmina Xiomara Yasmin Yolanda Yvonne Zoe
"""
_LATIN_MALE = """
Aaron Abdul Abraham Adam Adrian Ahmed Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfred Ali Alistair Allen Alvin Amir Anders Andreas Andrew
Andrzej Andy Angelo Anthony Antoine Anton Antonio Arjun Arnold Arthur Arturo Barry Bartholomew Ben Benjamin Bernard Bernd Bjorn Bob Boris Brandon Brendan Brian Bruce Bruno Bryan
Calvin Cameron Carl Carlos Cesar Charles Charlie Chris Christian Christoph Christopher Claude Clifford Clive Colin Conrad Craig Cyril Dale Damian Dan Daniel Darren Dave
David Deepak Dennis Derek Diego Dieter Dietmar Dirk Dmitri Dominic Donald Douglas Duncan Dustin Dylan Edgar Eduardo Edward Edwin Elias Elliott Emil Emmanuel Enrique Eric
Erich Erik Ernest Ernst Ethan Eugene Evan Fabian Felipe Felix Fernando Florian Francesco Francisco Francois Frederick Friedrich Fritz Gabriel Gareth Gary Geoffrey
Georg George Gerald Gerard Gerhard Giovanni Giuseppe Glenn Gordon Graham Greg Gregory Guillaume Gunther Gustav Hans Harald Harold Harry Hassan Hector Heinrich Heinz Helmut
Hendrik Henri Henry Herbert Herman Horst Howard Hubert Hugh Hugo Ian Ibrahim Igor Isaac Ivan Jack Jacob Jaime Jake Jakob James Jamie Jan Jason Javier Jeff Jeffrey
Jeremy Jerome Jerry Jesse Jim Jimmy Joachim Joe Joel Johan Johannes John Johnny Jonas Jonathan Jorge Jose Josef Joseph Joshua Juan Julian Julien Jurgen Justin Karl Keith Ken
Kenneth Kevin Klaus Krzysztof Kurt Kyle Larry Lars Laurent Lawrence Lee Leon Leonard Leonardo Lewis Liam Lorenzo Louis Luca Lucas Luigi Luis Lukas Luke Magnus Malcolm Manuel
Marc Marcel Marco Marcus Mario Markus Martin Mateusz Matteo Matthew Matthias Maurice Max Maximilian Michael Michel Miguel Mike Mohamed Mohammed Muhammad Nathan Nathaniel Neil Nicholas
Nicolas Nigel Nikolai Nils Noah Norman Oleg Oliver Omar Oscar Oswald Otto Pablo Paolo Patrick Paul Pavel Pedro Peter Phil Philip Philippe Phillip Pierre Piotr
Rafael Rahul Rainer Rajesh Ralph Ramon Raymond Reinhard Ricardo Richard Rick Robert Roberto Rodrigo Roger Roland Rolf Roman Ronald Rory Ross Roy Rudolf Rupert Russell Ryan Salvatore Sam
Samuel Sandeep Sanjay Scott Sean Sebastian Sergei Sergio Simon Stanley Stefan Stephen Steve Steven Stuart Sven Ted Terry Theodore Thomas Tim Timothy Tobias Todd Tom
Tomasz Tony Travis Trevor Tyler Ulrich Uwe Victor Vijay Vincent Vladimir Walter Wayne Werner Wilhelm William Wolfgang Xavier Yusuf Yves Zachary
"""
_CYRILLIC_FEMALE = """
Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Василиса Вероника Виктория Галина Дарья Диана Евгения Екатерина Елена Елизавета
Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Милана Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина
Раиса Светлана Снежана София Софья Таисия Тамара Татьяна Ульяна Юлия Яна Ярослава
"""
_CYRILLIC_MALE = """
Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Всеволод Вячеслав Геннадий
Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён
Сергей Станислав Степан Тарас Тимофей Тимур Фёдор Филипп Эдуард Юрий Яков Ярослав
"""
#: Also ordinary words, months or places; they name a person only before a surname.
_WORDS_FEMALE = "Amber April Carrie Charity Crystal Daisy Dawn Destiny Eve Faith Ginger Grace Hazel Holly Hope Iris Ivy Jade Joy June Lily May Olive Paris Pearl Penny Robin Rose Ruby Summer Violet"
_WORDS_MALE = "Art Austin Bill Chad Chase Chuck Clay Dean Don Drew Earl Frank Gene Grant Guy Jordan Lance Mark Nick Pat Pierce Ray Rich Rob Rod Rusty Wade Will"

WORDS = frozenset(f"{_WORDS_FEMALE} {_WORDS_MALE}".split())
#: No name is in two lists, so that each has one surrogate.
GIVEN_NAMES = {
    "latin_female": tuple(sorted({*_LATIN_FEMALE.split(), *_WORDS_FEMALE.split()})),
    "latin_male": tuple(sorted({*_LATIN_MALE.split(), *_WORDS_MALE.split()})),
    "cyrillic_female": tuple(sorted(_CYRILLIC_FEMALE.split())),
    "cyrillic_male": tuple(sorted(_CYRILLIC_MALE.split())),
}
